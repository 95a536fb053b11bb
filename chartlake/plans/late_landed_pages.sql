-- Fetches that landed more than 6 hours after they were fetched.
SELECT page_id, run_id, url, status,
       CAST(floor((epoch_us(landed_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM album_pages
WHERE epoch_us(landed_at) - epoch_us(fetched_at) > CAST(21600000000 AS BIGINT)
