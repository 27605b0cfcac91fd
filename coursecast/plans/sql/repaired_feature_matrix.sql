SELECT r.* EXCLUDE (split_name, passed_course),
       act_diff_day, uniq_hour_evn, uniq_hour_sub, sub_steps, evn_steps,
       pop_last_action, pop_last_sub, hard_step_solves, correct_ratio, loss_step,
       evn_steps - r.passed AS step_pas,
       r.discovered + r.passed + r.started_attempt + r.viewed + r.correct + r.wrong AS all_sum,
       passed_course
FROM repaired r JOIN matrices USING (split_name, user_id)
WHERE cut = 'window' AND split_name = 'train' AND user_id NOT IN (SELECT user_id FROM outlier_users)
