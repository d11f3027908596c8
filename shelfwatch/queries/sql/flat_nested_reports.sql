SELECT * EXCLUDE (_etag, _shelf)
FROM (
    SELECT * EXCLUDE (firm, product, dates), firm.recalling_firm, unnest(firm.address),
        unnest(product), unnest(dates)
    FROM nested_reports
)
