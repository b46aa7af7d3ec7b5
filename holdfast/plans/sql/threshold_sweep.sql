-- uses: sweep
SELECT * FROM sweep
