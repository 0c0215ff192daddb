-- Raw events of the shards in an inclusive text range, all columns unchanged.
SELECT * FROM web_events WHERE shard BETWEEN {{shard_start}} AND {{shard_end}}
