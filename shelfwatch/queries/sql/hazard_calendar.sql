-- uses: top_hazards
SELECT hazard_tag, make_date(initiated_year, initiated_month, 1) AS period, recalls, hazard_total,
    hazard_rank
FROM gold_hazard_month JOIN top_hazards USING (hazard_tag)
