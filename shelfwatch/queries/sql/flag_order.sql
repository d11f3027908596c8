SELECT * FROM (VALUES (1, 'chronic_high_severity'), (2, 'chronic'), (3, 'acute_severe'), (4, 'watch'))
    AS flags(priority, firm_flag)
