-- Channel catalog values (every column but the load stamp): one row per non-NULL channel id (DuckDB).
SELECT * FROM service_channels WHERE channel_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY channel_code NULLS LAST, channel_name NULLS LAST, channel_category NULLS LAST,
  is_digital NULLS LAST, description NULLS LAST) = 1
