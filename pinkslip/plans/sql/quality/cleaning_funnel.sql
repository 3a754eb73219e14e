WITH sizes AS (
    SELECT
        count(*) AS loaded,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM layoffs_raw)) AS unrepeated,
        (SELECT count(*) FROM $clean_for_analysis) AS cleaned,
        count($parsed_date) AS dated,
        (SELECT count(*) FROM $reported) AS counted
    FROM layoffs_raw
)
SELECT steps.*, rows_before - rows_after AS rows_removed
FROM sizes, (
    VALUES
        ('analysis', 'drop_repeats', loaded, unrepeated),
        ('analysis', 'drop_no_figures', unrepeated, cleaned),
        ('analysis', 'overall', loaded, cleaned),
        ('reporting', 'drop_undated', loaded, dated),
        ('reporting', 'drop_uncounted', dated, counted),
        ('reporting', 'overall', loaded, counted)
) AS steps (flow, step, rows_before, rows_after)
