SELECT
    request_id, company, summary.country, total_laid_off, layoff_events, avg_per_event,
    row_number() OVER (PARTITION BY request_id ORDER BY total_laid_off DESC, company, summary.country) AS rank
FROM slice_requests JOIN $company_summary AS summary USING (industry)
QUALIFY top_n < 0 OR rank <= top_n
