SELECT *, max(updated_at) OVER () AS new_watermark
FROM ${source_order_rows}
WHERE updated_at > ${orders_watermark}
