-- uses: metric_bundle_explode
SELECT metric_name, metric_type, description, metric_value,
       format(e'# HELP {0} {1}\n# TYPE {0} {2}\n{0} {3}\n', metric_name, coalesce(description, 'null'),
              coalesce(metric_type, 'null'),
              coalesce(round(metric_value::VARCHAR::DECIMAL(38, 18), 6)::VARCHAR, 'null')) AS exposition
FROM metric_bundle_explode
QUALIFY row_number() OVER (PARTITION BY metric_name ORDER BY log_offset DESC, log_partition DESC, entry_no DESC) = 1
