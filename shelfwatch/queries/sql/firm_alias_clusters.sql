-- uses: firm_alias_candidates, silver_recall
WITH RECURSIVE links AS (
    SELECT key_a, key_b FROM firm_alias_candidates UNION SELECT key_b, key_a FROM firm_alias_candidates
), reach(firm_key, member) AS (
    SELECT firm_key, firm_key FROM silver_firm
    UNION
    SELECT firm_key, key_b FROM reach JOIN links ON key_a = member
), sizes AS (
    SELECT firm_key AS member, count(*) AS n FROM silver_recall GROUP BY ALL
)
SELECT firm_key, max(n) FILTER (member = firm_key) AS recalls,
    first(member ORDER BY n DESC, member) AS cluster_key,
    count(*) AS cluster_size, sum(n)::BIGINT AS cluster_recalls
FROM reach JOIN sizes USING (member) GROUP BY firm_key
