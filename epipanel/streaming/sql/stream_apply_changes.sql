-- uses: replayed_changes
SELECT * FROM replayed_changes
