WITH ranked AS MATERIALIZED (
    SELECT order_id, place, ingestion_timestamp,
        struct_pack(customer_id, product_id, order_date, amount, order_status, updated_at) AS state
    FROM ${ranked_orders}),
commits AS (
    SELECT load.order_id, load.ingestion_timestamp AS commit_timestamp,
        arg_min(known.state, known.place) AS after,
        arg_min(known.state, known.place)
            FILTER (known.ingestion_timestamp < load.ingestion_timestamp) AS before
    FROM ranked AS load
    JOIN ranked AS known
        ON known.order_id = load.order_id AND known.ingestion_timestamp <= load.ingestion_timestamp
    GROUP BY load.order_id, load.ingestion_timestamp),
updates AS (SELECT * FROM commits WHERE before IS NOT NULL AND before IS DISTINCT FROM after)
SELECT commit_timestamp, 'insert' AS change_type, order_id, after.*
FROM commits
WHERE before IS NULL
UNION ALL SELECT commit_timestamp, 'update_preimage', order_id, before.* FROM updates
UNION ALL SELECT commit_timestamp, 'update_postimage', order_id, after.* FROM updates
