-- uses: calls
-- Each call at every 15-second tick whose last five minutes hold it.
SELECT *, 15 * ((micros + 14999999) // 15000000) + unnest(range(0, 300, 15)) AS tick FROM calls
