-- One full computation of the daily table (what batch-by-batch upserts must equal).
WITH e AS (SELECT event_id, user_id, lower(trim(event_type)) AS event_type,
                  CAST(timezone('UTC', event_ts) AS DATE) AS event_date FROM user_events),
d AS (SELECT event_date, COUNT(DISTINCT user_id) AS dau, COUNT(DISTINCT event_id) AS events FROM e GROUP BY event_date),
t AS (SELECT event_date, event_type, COUNT(DISTINCT event_id) AS n FROM e GROUP BY event_date, event_type),
m AS (SELECT event_date, map_from_entries(list(struct_pack(k := event_type, v := n))) AS event_counts
      FROM t GROUP BY event_date)
SELECT d.event_date, d.dau, d.events, m.event_counts FROM d JOIN m USING (event_date)
