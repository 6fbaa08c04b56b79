WITH pieces AS (
    SELECT
        order_id,
        order_ts,
        regexp_extract(
            order_ts,
            '^ *(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])(\d\d):([0-5]\d))?)? *$',
            ['on_day', 'clock', 'sign', 'offset_hours', 'offset_minutes']
        ) AS part
    FROM export_fact
    WHERE order_ts_parsed IS NULL
), zoned AS (
    SELECT
        *,
        coalesce(
            TRY_CAST(part.sign || part.offset_hours AS INTEGER) * 60
                + TRY_CAST(part.sign || part.offset_minutes AS INTEGER),
            0
        ) AS minutes_ahead
    FROM pieces
)
SELECT
    order_id,
    order_ts,
    CASE WHEN abs(minutes_ahead) <= 18 * 60 AND part.on_day >= '0001' AND coalesce(part.clock, '') < '24'
         THEN TRY_CAST(trim(concat(part.on_day, ' ', part.clock)) AS TIMESTAMP) - to_minutes(minutes_ahead)
    END AS repaired_ts,
    repaired_ts::DATE AS repaired_date
FROM zoned
