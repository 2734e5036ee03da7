"""Match people across vendor and customer records using only names and addresses.

There are no pairwise comparisons. Each record produces one match key per rule, records that share
a key are linked, and each connected component is a person. The cost is therefore linear in the
number of records, regardless of how many share a name or an address.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.functions import people
from sluiceway.functions.text import normalize_email
from sluiceway.operators.components import connected_components
from sluiceway.operators.joins import join_lookup, join_salted
from sluiceway.sources.tables import read_table
from sluiceway.workspace import materialize_to_parquet

RECORD_KEYS = {
    "prospects": "prospect_key",
    "sparse_prospects": "prospect_key",
    "vendor_customers": "customer_key",
}

# Two records in a tenant match if they agree on every field of any one rule. Each rule is named
# after the discrepancy it tolerates. All rules require the given name, because members of a
# household can share every other field.
MATCH_RULES = {
    "misspelt given name": ("given_spelling", "family", "street", "zip5"),
    "misspelt family name": ("given", "family_sound", "street", "zip5"),
    "misspelt street": ("given", "family", "house_number", "street_sound", "zip5"),
    "missing street": ("given", "family", "zip5", "zip4"),
    "wrong zip code": ("given", "family", "street", "town"),
    "new address": ("given", "family", "email_address"),
    "new family name": ("given", "street", "email_address"),
}

# An initial-only record is merged into a person only if the match on these fields is unambiguous.
INITIAL_RULE = ("initial", "family", "street", "zip5")
# Households may share an email address. Emails with more given names than this are not matched on.
MAX_NAMES_PER_EMAIL = 4

_DISPLAY_COLUMNS = (
    "master_person_id",
    "vendor_person_id",
    "full_name",
    "first_name",
    "last_name",
    "address_1",
    "city",
    "zipcode",
    "email",
)
_RECORD_COLUMNS = ("fi_id", "source_table", "record_key", *_DISPLAY_COLUMNS)
_COMPARISON_COLUMNS = (
    "given",
    "family_in_part",
    "family_in_name",
    "generation",
    "street",
    "house_number",
    "street_sound",
    "town",
    "zip5",
    "zip4",
    "email_address",
)
_PERSON_KEY = ("fi_id", "person_id")
_PROFILE_COLUMNS = ("generation", "keys", "initial_key", "has_initial_only")


def match_people(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Assign every input row a ``person_id`` shared with its matching rows.

    ``record_count`` and ``source_count`` are the number of rows and source tables per person.
    Existing IDs are not used for matching, so they can be used to validate the result.
    """
    normalized = _with_normalized_fields(_union_source_records(tables)).select(
        *_RECORD_COLUMNS, *_COMPARISON_COLUMNS
    )
    records = materialize_to_parquet(
        _with_match_keys(
            _nullify_shared_emails(materialize_to_parquet(normalized, "people"))
        ),
        "people",
    )
    row_counts = [
        F.count_if(F.col("source_table") == name).alias(name) for name in tables
    ]
    profiles = materialize_to_parquet(
        records.groupBy("fi_id", "profile", *_PROFILE_COLUMNS).agg(*row_counts),
        "profiles",
    )
    persons = _resolve_persons(profiles, list(tables))
    return join_salted(
        records.select(*_RECORD_COLUMNS, "profile"), persons, ["fi_id", "profile"]
    ).select(*_RECORD_COLUMNS, "person_id", "record_count", "source_count")


def _union_source_records(tables: Mapping[str, DataFrame]) -> DataFrame:
    source_dfs = [
        df.select(
            "fi_id",
            F.lit(name).alias("source_table"),
            F.col(RECORD_KEYS[name]).alias("record_key"),
            *_DISPLAY_COLUMNS,
            "zipcode_extended",
            (
                "suffix"
                if "suffix" in df.columns
                else F.lit(None).cast("string").alias("suffix")
            ),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, source_dfs)


def _with_normalized_fields(records: DataFrame) -> DataFrame:
    """Add normalized name, address and email columns for matching.

    First and last names are often truncated, missing or inconsistent with the full name, so use
    the longer form of the given name and keep the family name from both fields.
    """
    text_columns = {
        "full": people.normalize_name_order(F.col("full_name")),
        "first": "first_name",
        "last": "last_name",
        "suffix": "suffix",
        "street": people.extract_street_line(F.col("address_1")),
        "town": "city",
    }
    # Normalize as one array: six copies of the expression would exceed the JVM's method size
    # limit in the generated code.
    normalized = (
        records.withColumn(
            "words", F.transform(F.array(*text_columns.values()), people.plain_words)
        )
        .withColumns(
            {name: F.col("words")[index] for index, name in enumerate(text_columns)}
        )
        .withColumn("name", people.strip_generation_suffix(F.col("full")))
    )

    given_from_full = people.first_word("name")
    given_from_first = people.first_word("first")
    name = F.col("name")
    return normalized.withColumns(
        {
            "given": F.when(
                given_from_full.startswith(given_from_first), given_from_full
            ).otherwise(given_from_first),
            "family_in_part": people.last_word(
                people.strip_generation_suffix(F.col("last"))
            ),
            "family_in_name": F.when(
                name.contains(" "), people.last_word(name)
            ).otherwise(""),
            "generation": F.coalesce(
                *[people.extract_generation(F.col(c)) for c in ("suffix", "full")]
            ),
            "street": people.abbreviate_street_suffix(F.col("street")),
            "house_number": people.extract_house_number(F.col("street")),
            "street_sound": people.street_phonetic_key(
                people.abbreviate_street_suffix(F.col("street"))
            ),
            "zip5": people.postal_code_or_null(F.col("zipcode"), 5),
            "zip4": people.postal_code_or_null(F.col("zipcode_extended"), 4),
            "email_address": people.nullify_placeholder_email(normalize_email("email")),
        }
    )


def _nullify_shared_emails(records: DataFrame) -> DataFrame:
    """Replace emails shared by many people, such as a branch mailbox, with an empty string."""
    shared_emails = (
        records.filter(F.col("email_address") != "")
        .groupBy("email_address")
        .agg((F.count_distinct("given") > MAX_NAMES_PER_EMAIL).alias("is_shared"))
        .filter("is_shared")
    )
    cleaned_email = F.when(F.col("is_shared"), "").otherwise(F.col("email_address"))
    return join_lookup(records, shared_emails, ["email_address"], "left").withColumn(
        "email_address", cleaned_email
    )


def _with_match_keys(records: DataFrame) -> DataFrame:
    """Add the match ``keys`` and a ``profile`` ID shared by records with identical keys.

    A record with no applicable rule gets its own profile, so sparse records are not merged.
    """
    family_names = F.array_distinct(F.array("family_in_part", "family_in_name"))
    family = F.coalesce(F.nullif("family_in_part", F.lit("")), "family_in_name")
    keyed = records.withColumns(
        {
            "keys": F.array_distinct(
                F.array_compact(F.flatten(F.transform(family_names, _build_match_keys)))
            ),
            "initial_key": _hash_match_key(
                INITIAL_RULE, family=family, initial=F.left("given", F.lit(1))
            ),
            "has_initial_only": F.length("given") == 1,
        }
    )
    profile_id = F.when(F.size("keys") > 0, F.xxhash64("fi_id", *_PROFILE_COLUMNS))
    profile_id = profile_id.otherwise(F.xxhash64(*_RECORD_COLUMNS))
    return keyed.select(
        *_RECORD_COLUMNS, *_PROFILE_COLUMNS, profile_id.alias("profile")
    )


def _build_match_keys(family: Column) -> Column:
    """Build one match key per rule, or one per spelling variant for fuzzy given-name rules."""
    overrides = {"family": family, "family_sound": F.soundex(family)}

    def build_rule_keys(fields: Sequence[str]) -> Column:
        if "given_spelling" not in fields:
            return F.array(_hash_match_key(fields, **overrides))
        variants = people.deletion_variants(F.col("given"))
        return F.transform(
            variants,
            lambda variant: _hash_match_key(
                fields, **overrides, given_spelling=variant
            ),
        )

    return F.concat(*map(build_rule_keys, MATCH_RULES.values()))


def _hash_match_key(fields: Sequence[str], **overrides: Column) -> Column:
    """Hash a rule's fields, returning null if any of them is missing."""
    values = [overrides[name] if name in overrides else F.col(name) for name in fields]
    return F.when(F.least(*values) != "", F.xxhash64(F.lit(" ".join(fields)), *values))


def _build_edges(profiles: DataFrame) -> DataFrame:
    """Build an edge from each profile to the minimum profile ID for each shared match key."""
    match_keys = profiles.select(
        "fi_id", F.col("profile").alias("a"), F.explode("keys").alias("key")
    )
    shared_keys = (
        match_keys.groupBy("fi_id", "key")
        .agg(F.count("*").alias("profiles"), F.min("a").alias("b"))
        .filter(F.col("profiles") > 1)
        .drop("profiles")
    )
    edges = join_lookup(match_keys, shared_keys, ["fi_id", "key"]).select(
        "fi_id", "a", "b"
    )
    return edges.filter(F.col("a") != F.col("b")).distinct()


def _resolve_persons(profiles: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Map each profile to a ``person_id``, with that person's record and source counts."""
    components = connected_components(
        materialize_to_parquet(_build_edges(profiles), "ties")
    )
    clustered = materialize_to_parquet(
        profiles.join(
            components.withColumnRenamed("node", "profile"),
            ["fi_id", "profile"],
            "left",
        )
        .withColumn("person_id", F.coalesce("component", "profile"))
        .drop("keys", "component", "size"),
        "persons",
    )
    resolved = materialize_to_parquet(
        _split_by_generation(
            materialize_to_parquet(_merge_initial_only_matches(clustered), "persons")
        ),
        "persons",
    )
    person_counts = resolved.groupBy("fi_id", "person_id").agg(
        sum(F.sum(source) for source in sources).alias("record_count"),
        sum((F.sum(source) > 0).cast("int") for source in sources).alias(
            "source_count"
        ),
    )
    return join_salted(
        resolved.select("fi_id", "profile", "person_id"), person_counts, _PERSON_KEY
    )


def _merge_initial_only_matches(clustered: DataFrame) -> DataFrame:
    """Merge each initial-only person into the matching full-name person, if the match is unique.

    Runs after connected components so that an initial never links two different full names.
    """

    def unique_or_null(column: str) -> Column:
        return F.when(F.min(column) == F.max(column), F.min(column)).alias("fitting")

    full_names = clustered.filter(~F.col("has_initial_only")).dropna(
        subset="initial_key"
    )
    candidates = full_names.groupBy("fi_id", "initial_key").agg(
        unique_or_null("person_id")
    )
    initial_only = (
        clustered.filter("has_initial_only")
        .select(*_PERSON_KEY, "initial_key")
        .distinct()
    )
    matched = initial_only.join(candidates, ["fi_id", "initial_key"]).groupBy(
        *_PERSON_KEY
    )
    matched = join_lookup(
        clustered, matched.agg(unique_or_null("fitting")), _PERSON_KEY, "left"
    )
    return matched.withColumn("person_id", F.coalesce("fitting", "person_id")).drop(
        "fitting"
    )


def _split_by_generation(clustered: DataFrame) -> DataFrame:
    """Split clusters with conflicting generational suffixes (e.g. Sr. and Jr.), however linked.

    Records in such a cluster that have no suffix are ambiguous and form a separate person.
    """
    has_conflict = (F.min("generation") != F.max("generation")).alias(
        "spans_generations"
    )
    conflicts = (
        clustered.groupBy(*_PERSON_KEY).agg(has_conflict).filter("spans_generations")
    )
    split_person_id = F.when(
        F.col("spans_generations"), F.xxhash64("person_id", "generation")
    )
    flagged = join_lookup(clustered, conflicts, _PERSON_KEY, "left")
    return flagged.withColumn("person_id", F.coalesce(split_person_id, "person_id"))


def match_people_across_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers and both vendors' prospects, each with a resolved ``person_id``."""
    return match_people(
        {name: read_table(spark, data_dir, name) for name in RECORD_KEYS}
    )
