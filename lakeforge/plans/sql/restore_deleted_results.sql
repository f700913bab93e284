-- Restoring from the version after the last delivery gives that version back.
SELECT * FROM ({results_as_of})
