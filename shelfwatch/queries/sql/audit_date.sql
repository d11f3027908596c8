SELECT max(landed_at)::DATE AS audit_day FROM recall_reports
