-- Classified sessions over the events selected by the event filter, cut by date.
SELECT * FROM {{classified_sessions}} AS c WHERE {{date_filter}}
