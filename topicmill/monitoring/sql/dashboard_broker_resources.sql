-- uses: minute_readings
SELECT env, instance, tick,
       sum(reading) FILTER (metric_name = 'heap_bytes' AND kind = 'used') AS heap_used,
       sum(reading) FILTER (metric_name = 'non_heap_bytes' AND kind = 'used') AS non_heap_used,
       sum(reading) FILTER (metric_name = 'gc_time_ms_total') AS gc_time_ms_total,
       sum(reading) FILTER (metric_name = 'cpu_load') AS cpu_load,
       sum(reading) FILTER (metric_name = 'process_cpu_load') AS process_cpu_load,
       sum(reading) FILTER (metric_name = 'open_files') AS open_files,
       sum(reading) FILTER (metric_name = 'free_memory_bytes') AS free_memory_bytes,
       sum(reading) FILTER (metric_name = 'virtual_memory_bytes') AS virtual_memory_bytes
FROM minute_readings
GROUP BY env, instance, tick
HAVING coalesce(heap_used, non_heap_used, gc_time_ms_total, cpu_load, process_cpu_load, open_files,
                free_memory_bytes, virtual_memory_bytes) IS NOT NULL
