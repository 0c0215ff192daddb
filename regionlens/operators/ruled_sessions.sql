-- Labelled sessions with the number of their channel rule.  The rules are rows:
-- which text a word is looked for in, whether it must be the whole text, and how
-- many of the rule's texts must have a hit.  The lowest rule that is met counts.
WITH rules(rule, label, texts) AS (
  VALUES (1, 'Paid Search', 1), (2, 'Paid Search', 2), (3, 'Paid Social', 2), (4, 'Display', 1),
    (5, 'Organic Search', 1), (6, 'Organic Social', 1), (7, 'Email', 1), (8, 'Affiliates', 1),
    (9, 'Referral', 1), (10, 'Direct', 1), (11, 'Other', 1)
),
words AS (
  SELECT rule, side, whole, unnest(string_split(list, ' ')) AS word
  FROM (VALUES
    (1, 'click', true, 'present'),
    (2, 'medium', true, 'cpc ppc paidsearch'),
    (2, 'source', false, 'google bing yahoo duckduckgo'),
    (3, 'medium', true, 'cpc ppc paid paid_social paidsocial paid-social'),
    (3, 'source', false, 'facebook instagram meta pinterest tiktok snapchat'),
    (3, 'source', true, 'fb ig'),
    (4, 'medium', true, 'display banner cpm interstitial'),
    (5, 'medium', true, 'organic'),
    (6, 'medium', true, 'social social-network social-media sm'),
    (6, 'source', false, 'facebook instagram pinterest tiktok linkedin twitter t.co youtube'),
    (7, 'medium', true, 'email'),
    (7, 'source', false, 'mail ometria'),
    (8, 'medium', true, 'affiliate affiliates'),
    (9, 'medium', true, 'referral'),
    (10, 'exact source', true, '(direct)'),
    (11, 'click', false, '')
  ) AS lists(rule, side, whole, list)
),
flat AS (SELECT *, user_pseudo_id || '-' || sid AS session_id FROM {{flatten_events}} AS f WHERE sid IS NOT NULL),
places AS (
  -- One row per session and kind of place, holding its greatest name.
  SELECT dt, session_id, kind, max(name) AS name
  FROM (UNPIVOT (SELECT dt, session_id, country, region, city FROM flat) ON country, region, city INTO NAME kind VALUE name)
  WHERE name <> '(not set)' GROUP BY ALL
),
placed AS (
  SELECT dt, session_id, any_value(name) FILTER (kind = 'country') AS country,
    any_value(name) FILTER (kind = 'region') AS region, any_value(name) FILTER (kind = 'city') AS city
  FROM places GROUP BY ALL
),
touched AS (
  SELECT DISTINCT ON (dt, session_id) dt, session_id, struct_pack(src := src, med := med, gclid := gclid) AS ts
  FROM flat WHERE coalesce(src, med, gclid) IS NOT NULL
  ORDER BY dt, session_id, event_timestamp, src NULLS FIRST, med NULLS FIRST, gclid NULLS FIRST
),
acted AS (
  SELECT dt, session_id, any_value(user_pseudo_id) AS user_pseudo_id,
    coalesce(bool_or(engaged = '1'), false)::BIGINT AS engaged,
    bool_or(event_name = 'first_visit')::BIGINT AS is_new_user,
    count_if(event_name = 'purchase')::BIGINT AS transactions,
    coalesce(sum(purchase_revenue::DECIMAL(38, 6)) FILTER (event_name = 'purchase'), 0)::DOUBLE AS revenue
  FROM flat GROUP BY ALL
),
sessions AS (
  SELECT a.*, coalesce(p.country, '(not set)') AS country, coalesce(p.region, '(not set)') AS region,
    coalesce(p.city, '(not set)') AS city, t.ts
  FROM acted a
  LEFT JOIN placed p ON p.dt = a.dt AND p.session_id IS NOT DISTINCT FROM a.session_id
  LEFT JOIN touched t ON t.dt = a.dt AND t.session_id IS NOT DISTINCT FROM a.session_id
),
texts AS (
  SELECT ts, unnest([
    {'side': 'click', 'said': if(ts.gclid IS NULL, '', 'present')},
    {'side': 'medium', 'said': lower(coalesce(ts.med, ''))},
    {'side': 'source', 'said': lower(coalesce(ts.src, ''))},
    {'side': 'exact source', 'said': coalesce(ts.src, '(direct)')}], recursive := true)
  FROM (SELECT DISTINCT ts FROM sessions)
),
met AS (
  SELECT ts, rule FROM texts JOIN words USING (side) JOIN rules USING (rule)
  WHERE if(whole, said = word, contains(said, word))
  GROUP BY ts, rule, rules.texts HAVING count(DISTINCT side) >= rules.texts
),
ruled AS (SELECT ts, min(rule) AS rule FROM met GROUP BY ts)
SELECT s.dt, s.session_id, s.user_pseudo_id, s.country, s.region, s.city, s.engaged, s.is_new_user, s.transactions,
  s.revenue, s.ts,
  if(s.country = 'United Kingdom', coalesce(m.tv_region, 'UK - Other'), 'Non-UK') AS tv_region,
  rules.label AS channel, r.rule
FROM sessions s
JOIN ruled r ON r.ts IS NOT DISTINCT FROM s.ts
JOIN rules ON rules.rule = r.rule
LEFT JOIN tv_region_map m ON m.region = s.region AND translate(m.city, '"', '') = s.city
