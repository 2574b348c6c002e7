-- The documents in force once all have arrived.
-- needs: newest_changes
FROM newest_changes
