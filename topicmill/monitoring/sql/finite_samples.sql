-- The greatest finite value of each series and time.
-- uses: labelled_samples
SELECT * EXCLUDE (entries, sample_value), max(sample_value) AS sample_value
FROM labelled_samples
WHERE sample_value IS NOT NULL
GROUP BY ALL
