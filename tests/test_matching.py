"""Tests for entity resolution by name and address. All personal data is synthetic."""

from collections import defaultdict

import duckdb

from sluiceway.plans.identity.matching import match_people, match_people_across_vendors
from tests.comparison import assert_matches_sql
from tests.tables import make_df, values

BASE_PERSON = {
    "fi_id": 1,
    "full_name": "Adaline B Quillfeather",
    "first_name": "Adaline",
    "last_name": "Quillfeather",
    "address_1": "12 Mossy Street",
    "city": "Fernvale",
    "zipcode": "01234",
    "zipcode_extended": "0001",
}
EMAIL = "ada@mail.test"
OTHER_ADDRESS = {"address_1": "9 Other Rd", "city": "Elmby", "zipcode": "99999"}

MATCHING_CASES = {
    "shouted": {"full_name": "QUILLFEATHER, ADALINE", "address_1": "12 MOSSY ST."},
    "short given name": {"first_name": "Ada"},
    "accent": {"full_name": None, "first_name": " Adalíne "},
    "no name parts": {"first_name": None, "last_name": ""},
    "family typo": {"full_name": "Adaline Quilfeather", "last_name": "Quilfeather"},
    "street typo": {"address_1": "12 Mosy St", "zipcode_extended": None},
    "no street": {"address_1": None},
    "note and bad zip": {
        "address_1": "c/o front desk\r\n12 Mossy St",
        "zipcode": "00000",
    },
    "moved": {**OTHER_ADDRESS, "email": f" {EMAIL.upper()}"},
    "married": {"full_name": "Adaline Thorn", "last_name": "Thorn", "email": EMAIL},
}
NON_MATCHING_CASES = {
    "spouse": {"full_name": "Bo Quillfeather", "first_name": "Bo", "email": EMAIL},
    "namesake": {**OTHER_ADDRESS, "address_1": "70 Far Ln", "zipcode": "55555"},
    "other tenant": {"fi_id": 2},
    "nameless": {"full_name": None, "first_name": None, "last_name": None},
    "also nameless": {"full_name": None, "first_name": None, "last_name": None},
}


def run_matching(spark, prospects: dict, customers: dict):
    def build_rows(key_column, variants):
        return [
            {**BASE_PERSON, **overrides, key_column: key}
            for key, overrides in variants.items()
        ]

    return match_people(
        {
            "prospects": make_df(
                spark, "prospects", build_rows("prospect_key", prospects)
            ),
            "vendor_customers": make_df(
                spark, "vendor_customers", build_rows("customer_key", customers)
            ),
        }
    )


def get_match_groups(result) -> set[frozenset]:
    keys_by_person = defaultdict(set)
    for person_id, key in values(result, "person_id", "record_key"):
        keys_by_person[person_id].add(key)
    return set(map(frozenset, keys_by_person.values()))


def test_variants_are_merged_and_distinct_people_are_not(spark):
    result = run_matching(
        spark, MATCHING_CASES | NON_MATCHING_CASES, {"customer": {"email": EMAIL}}
    )
    assert get_match_groups(result) == {
        frozenset([*MATCHING_CASES, "customer"]),
        *[frozenset([key]) for key in NON_MATCHING_CASES],
    }
    group_sizes = set(values(result, "record_count", "source_count"))
    assert group_sizes == {(len(MATCHING_CASES) + 1, 2), (1, 1)}


def test_conflicting_suffixes_at_same_address_are_not_merged(spark):
    junior, senior = (
        {"full_name": f"Adaline Quillfeather {suffix}"} for suffix in ("Jr.", "Sr")
    )
    result = run_matching(
        spark, {"junior": junior, "senior": senior}, {"junior too": {"suffix": "JR"}}
    )
    assert get_match_groups(result) == {
        frozenset(["junior", "junior too"]),
        frozenset(["senior"]),
    }


def make_person(given: str, family: str = "Wu", **overrides) -> dict:
    return {
        "full_name": f"{given} {family}",
        "first_name": given,
        "last_name": family,
        **overrides,
    }


def test_common_names_are_not_merged_by_weak_evidence(spark):
    def make_smith(number: int, **overrides) -> dict:
        address = {
            "address_1": f"{number} Far Ln",
            "city": f"Ely{number}",
            "zipcode": f"5000{number}",
        }
        return make_person("John", "Smith", **address | overrides)

    records = {
        **{f"placeholder {n}": make_smith(n, email="none@post.test") for n in (1, 2)},
        **{f"branch mail {n}": make_smith(n, email="desk@bank.test") for n in (3, 4)},
        **{
            n: make_person(n, email="desk@bank.test") for n in ("Ann", "Bo", "Cy", "Di")
        },
        "oak": make_smith(5, address_1="12 Oak St", zipcode_extended=None),
        "harbor": make_smith(5, address_1="12 Harbor Blvd", zipcode_extended=None),
        **{
            n: make_person(n)
            for n in ("Mario", "Maria", "Daniel", "Danielle", "Jon", "Joan")
        },
    }
    assert get_match_groups(run_matching(spark, records, {})) == {
        frozenset([key]) for key in records
    }


def test_conflicting_suffixes_are_not_merged_transitively(spark):
    records = {
        "junior": {"suffix": "Jr"},
        "either": {"email": EMAIL},
        "senior": {**OTHER_ADDRESS, "suffix": "Sr", "email": EMAIL},
    }
    assert get_match_groups(run_matching(spark, records, {})) == {
        frozenset([key]) for key in records
    }


def test_given_name_typos_and_unambiguous_initials_match(spark):
    names = ("Katherine", "Kathrine", "Katharine", "K", "Liam", "Lucy", "L")
    assert get_match_groups(
        run_matching(spark, {name: make_person(name) for name in names}, {})
    ) == {
        frozenset(names[:4]),
        *[frozenset([name]) for name in names[4:]],
    }


def test_every_row_is_assigned_a_person_id(spark, awkward_dir, no_automatic_broadcast):
    result = match_people_across_vendors(spark, awkward_dir).filter(
        "person_id IS NOT NULL"
    )
    expected = """
        SELECT fi_id, 'prospects' AS source_table, prospect_key AS record_key FROM prospects
        UNION ALL SELECT fi_id, 'sparse_prospects', prospect_key FROM sparse_prospects
        UNION ALL SELECT fi_id, 'vendor_customers', customer_key FROM vendor_customers
    """
    assert_matches_sql(
        result.select("fi_id", "source_table", "record_key"), expected, awkward_dir
    )


def test_precision_and_recall_against_held_out_person_ids(spark, sample_dir):
    connection = duckdb.connect()
    connection.register(
        "people", match_people_across_vendors(spark, sample_dir).toArrow()
    )
    ((precision, recall),) = connection.execute("""
        SELECT count_if(same_id AND matched) / count_if(matched),
               count_if(same_id AND matched) / count_if(same_id)
        FROM (
            SELECT a.master_person_id = b.master_person_id AS same_id,
                   a.person_id = b.person_id AS matched
            FROM people a JOIN people b ON a.fi_id = b.fi_id AND a.source_table < b.source_table
            WHERE a.master_person_id <> '' AND b.master_person_id <> ''
        )
    """).fetchall()
    assert precision > 0.99
    assert recall > 0.95
