-- uses: request_problems
SELECT * FROM request_problems
