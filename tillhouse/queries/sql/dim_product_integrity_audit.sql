WITH versions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id, effective_start_date AS opens,
        coalesce(effective_end_date, DATE 'infinity') AS closes
    FROM stored_dim_product),
covering AS (SELECT * FROM versions WHERE opens < closes),
inner_days AS (
    SELECT product_id, unnest(range(min(opens), max(opens), INTERVAL 1 DAY))::DATE AS day
    FROM covering
    GROUP BY product_id),
gaps AS (
    SELECT product_id FROM inner_days AS d
    ANTI JOIN covering AS c ON c.product_id = d.product_id AND opens <= day AND day < closes),
pairs AS (
    SELECT a.product_id FROM covering AS a
    JOIN covering AS b
        ON b.product_id = a.product_id AND a.id < b.id
        AND a.opens < b.closes AND b.opens < a.closes),
findings AS (
    SELECT product_id, count(*) AS version_count, count(*) FILTER (is_current) AS current_count,
        count(*) FILTER (is_current <> (effective_end_date IS NULL)) AS flag_mismatches,
        count(*) FILTER (closes <= opens) AS empty_versions,
        (SELECT count(*) FROM pairs WHERE pairs.product_id = v.product_id) AS overlapping_pairs,
        (SELECT count(*) FROM gaps WHERE gaps.product_id = v.product_id) AS gap_days
    FROM versions AS v
    GROUP BY product_id)
SELECT * FROM findings
WHERE current_count <> 1 OR flag_mismatches + empty_versions + overlapping_pairs + gap_days > 0
