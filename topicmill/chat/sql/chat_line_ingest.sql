-- uses: line_events
SELECT line_id, batch_no, user_id, recipient_id, message,
       CASE WHEN millis >= epoch_ms(TIMESTAMP '0001-01-01') AND millis < epoch_ms(TIMESTAMP '10000-01-01')
            THEN epoch_ms(millis) END AS sent_at
FROM line_events
