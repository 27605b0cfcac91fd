SELECT offset_hours, length_hours, user_id, step_id, timestamp, action AS submission_status
FROM train_log, (VALUES (0, 48), (24, 24)) spans(offset_hours, length_hours)
WHERE source = 'submission'
  AND own_elapsed BETWEEN offset_hours * 3600 AND (offset_hours + length_hours) * 3600
