-- uses: early_changes as global_changes, replayed_changes
SELECT * FROM replayed_changes
