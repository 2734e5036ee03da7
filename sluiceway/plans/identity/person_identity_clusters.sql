WITH RECURSIVE together AS (
    SELECT fi_id, 'prospect' AS a_type, prospect_key AS a, 'person' AS b_type, master_person_id AS b
    FROM prospects
    UNION
    SELECT fi_id, 'customer', customer_key, 'person', master_person_id FROM vendor_customers
    UNION
    SELECT fi_id, 'prospect', prospect_key, 'customer', customer_key FROM prospect_customer_mapping
), ties AS (
    SELECT fi_id, a_type AS id_type, a AS id_value, a_type || ':' || a AS here,
           if(rtrim(b, ' ') <> '', b_type || ':' || b, here) AS there
    FROM (SELECT * FROM together UNION SELECT fi_id, b_type, b, a_type, a FROM together)
    WHERE rtrim(a, ' ') <> ''
), reachable AS (
    SELECT fi_id, id_type, id_value, here AS reached FROM ties
    UNION
    SELECT r.fi_id, r.id_type, r.id_value, there
    FROM reachable r JOIN ties ON ties.fi_id = r.fi_id AND here = reached
)
SELECT fi_id, id_type, id_value, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable GROUP BY ALL
