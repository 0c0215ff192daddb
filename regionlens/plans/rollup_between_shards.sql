-- geo_daily over the events selected by the event filter, optionally cut by date.
SELECT * FROM {{geo_daily}} AS g WHERE {{date_filter}}
