-- Every sample with its label text and the labels that the dashboards use. A value that is not finite is null.
SELECT metric_name,
       list_sort([e FOR e IN map_entries(label_map) IF e.value <> '']) AS entries,
       coalesce(array_to_string([e.key || '=' || e.value FOR e IN entries], ','), '') AS labels,
       coalesce(label_map['env'], '') AS env, coalesce(label_map['job'], '') AS job,
       coalesce(label_map['instance'], '') AS instance, coalesce(label_map['topic'], '') AS topic,
       coalesce(label_map['partition'], '') AS partition_label, coalesce(label_map['client_id'], '') AS client_id,
       coalesce(label_map['aggregate'], '') AS period, coalesce(label_map['type'], '') AS kind,
       coalesce(label_map['connector'], '') AS connector,
       sampled_at AT TIME ZONE 'UTC' AS sampled_at, max(sampled_at) OVER () AT TIME ZONE 'UTC' AS end_at,
       if(isfinite(sample_value), sample_value, NULL) AS sample_value
FROM metric_samples
