-- Current Silver: per key the row of its greatest batch, each batch as its latest attempt wrote it.
WITH valid AS (
    SELECT * FROM silver_batches
    QUALIFY attempt = max(attempt) OVER (PARTITION BY batch_id)
)
SELECT * EXCLUDE (batch_id, attempt) FROM valid
QUALIFY row_number() OVER (
    PARTITION BY order_id, status
    ORDER BY batch_id DESC, _ingested_at DESC, kafka_ts DESC, "partition" DESC, "offset" DESC
) = 1
