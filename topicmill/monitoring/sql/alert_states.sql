-- uses: broker_evaluations
SELECT labels, tick, reading, alert_state, bad_since FROM broker_evaluations
