-- The session_engaged parameter as text, string slot first.
WITH t AS (
  SELECT
    event_timestamp, user_pseudo_id,
    coalesce(
      list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.string_value,
      CAST(list_filter(event_params, lambda p: p.key = 'session_engaged')[1].value.int_value AS VARCHAR)
    ) AS engaged_text
  FROM web_events
)
SELECT event_timestamp, user_pseudo_id, engaged_text,
       CAST(CASE WHEN engaged_text = '1' THEN 1 ELSE 0 END AS BIGINT) AS is_engaged
FROM t
