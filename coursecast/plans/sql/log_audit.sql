WITH rules(rule_name) AS (
    VALUES ('missing_attempt'), ('abandoned_attempt'), ('correct_not_passed'),
           ('passed_not_correct'), ('viewed_not_discovered'), ('discovered_passed_mismatch'),
           ('undiscovered'), ('unviewed')
)
SELECT split_name || '_' || cut AS view_name, rule_name, pairs.* EXCLUDE (cut, split_name)
FROM pairs, rules
WHERE view_name IN ('train_full', 'train_window', 'score_window') AND CASE rule_name
    WHEN 'missing_attempt' THEN is_problem AND started_attempt = 0 AND correct + wrong + passed > 0
    WHEN 'abandoned_attempt' THEN is_problem AND started_attempt > 0 AND correct + wrong = 0
    WHEN 'correct_not_passed' THEN is_problem AND correct > 0 AND passed = 0
    WHEN 'passed_not_correct' THEN is_problem AND passed > 0 AND correct = 0
    WHEN 'viewed_not_discovered' THEN is_problem AND viewed > 0 AND discovered = 0
    WHEN 'discovered_passed_mismatch' THEN NOT is_problem AND discovered <> passed
    WHEN 'undiscovered' THEN discovered = 0
    WHEN 'unviewed' THEN viewed = 0
END
