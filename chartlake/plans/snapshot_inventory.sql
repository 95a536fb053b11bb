-- Per layer and snapshot: data files, bytes, leftovers, completeness, last write.
SELECT layer, snapshot_id,
       count(*) FILTER (WHERE NOT ends_with(path, '/_SUCCESS') AND NOT contains(path, '/_temporary/')) AS data_files,
       CAST(coalesce(sum(size_bytes) FILTER (WHERE NOT ends_with(path, '/_SUCCESS')
                                           AND NOT contains(path, '/_temporary/')), 0) AS BIGINT) AS data_bytes,
       count(*) FILTER (WHERE contains(path, '/_temporary/')) AS leftovers,
       bool_or(ends_with(path, '/_SUCCESS')) AS complete,
       max(modification_time) AS last_modified
FROM snapshot_files
GROUP BY layer, snapshot_id
