-- uses: cleaned_reports
SELECT recalling_firm, firm_key, count(*) AS reports FROM cleaned_reports GROUP BY ALL
