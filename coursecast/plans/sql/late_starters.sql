SELECT late_submitters.*, passed_course FROM late_submitters JOIN course_labels USING (user_id)
