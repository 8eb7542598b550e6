-- Staging after two runs of the stream.
-- uses: staged_twice
SELECT * FROM staged_twice
