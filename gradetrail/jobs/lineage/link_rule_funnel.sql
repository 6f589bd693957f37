-- How many candidate links each rule rejects and leaves.
SELECT rule_no, reason,
       (SELECT count(*) FROM link_verdicts WHERE failed_rule = rule_no) AS rejected,
       (SELECT count(*) FROM link_verdicts WHERE coalesce(failed_rule, 10) > rule_no) AS rows_left
FROM (VALUES
    (1, 'the school is still open, or its successor only planned'),
    (2, 'both schools ran side by side for more than a year'),
    (3, 'the link is labelled an amalgamation, merger or split'),
    (4, 'the register gives amalgamation as a reason'),
    (5, 'the school has several successors'),
    (6, 'the successor has several predecessors'),
    (7, 'the school is linked to itself'),
    (8, 'the age range grew into that of a full primary school'),
    (9, 'the name changed into that of a full primary school')
) AS rules(rule_no, reason)
