-- uses: broker_evaluations
SELECT labels, tick, instance, notice FROM broker_evaluations WHERE notice IS NOT NULL
