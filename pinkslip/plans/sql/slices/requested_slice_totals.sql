SELECT
    request_id, coalesce(sum(events), 0)::BIGINT AS layoff_events,
    count(DISTINCT company) AS companies, sum(jobs) AS total_laid_off
FROM slice_requests AS request
LEFT JOIN $company_quarters AS cell
    ON year BETWEEN year_start AND year_end
    AND translate(cell.industry, $capitals, lower($capitals))
        LIKE translate(request.industry, $capitals, lower($capitals))
    AND translate(cell.country, $capitals, lower($capitals))
        LIKE translate(request.country, $capitals, lower($capitals))
GROUP BY request_id
