-- A spell starts where the day before is uncovered, and ends at the next uncovered day.
WITH cover AS (
    SELECT fi_id, lower(rtrim(subscriber_id, ' ')) AS subscriber_key,
           effective_date AS first_day, end_date
    FROM ({{subscription_terms}})
    WHERE has_subscriber AND end_date > effective_date
), starts AS (
    SELECT DISTINCT fi_id, subscriber_key, first_day AS spell_start
    FROM cover AS this
    WHERE NOT EXISTS (
        SELECT 1 FROM cover AS other
        WHERE other.fi_id = this.fi_id AND other.subscriber_key = this.subscriber_key
          AND other.first_day < this.first_day AND other.end_date >= this.first_day
    )
), spells AS (
    SELECT cover.fi_id, cover.subscriber_key, spell_start,
           max(end_date) AS spell_end, count(*) AS subscription_count
    FROM cover ASOF JOIN starts
        ON cover.fi_id = starts.fi_id AND cover.subscriber_key = starts.subscriber_key
        AND first_day >= spell_start
    GROUP BY ALL
)
SELECT *,
       (spell_start - lag(spell_end) OVER (PARTITION BY fi_id, subscriber_key ORDER BY spell_start))
           ::INTEGER AS gap_days
FROM spells
