"""The semantic layer: a fact view over the clean table and four summary views.

Each view is defined once in Spark SQL, because only SQL text can be stored in the catalog, where analysts
can query it from their own sessions and it reflects table reloads. The DataFrame functions run the same
SQL.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pinkslip.functions.numbers import exact_mean_sql
from pinkslip.operators.totals import ROLLING_MONTHS
from pinkslip.schemas import FUNDS_IN_MILLIONS

FACT_VIEW = "v_layoffs_clean"

_AVG_PCT_LAID_OFF = exact_mean_sql("percentage_laid_off", 4, "round")


def _fact_sql(clean_table: str, columns: Sequence[str]) -> str:
    # Stored tables are partitioned by year. Selecting that column directly enables partition pruning.
    year_expr = "year" if "year" in columns else "year(date)"
    funds_expr = next(
        (name for name in (FUNDS_IN_MILLIONS, "funds_raised") if name in columns),
        "double(0)",
    )
    return f"""
        SELECT company, industry, country, stage, date,
               {year_expr} AS year,
               month(date) AS month,
               left(string(date(date)), 7) AS year_month,
               concat('Q', quarter(date)) AS quarter,
               total_laid_off, percentage_laid_off,
               {funds_expr} AS funds_raised_millions
        FROM {clean_table}
        WHERE date IS NOT NULL AND total_laid_off IS NOT NULL"""


def _totals_sql(facts: str, keys: str) -> str:
    """Build a subquery with all metrics per group. Spark prunes those that a view does not select."""
    metrics = (
        "count(*) AS layoff_events",
        "count(DISTINCT company) AS companies_affected",
        "sum(total_laid_off) AS total_laid_off",
        "round(avg(total_laid_off)) AS avg_per_event",
        f"{_AVG_PCT_LAID_OFF} AS avg_pct_laid_off",
        "min(date) AS first_layoff_date",
        "max(date) AS last_layoff_date",
    )
    return f"(SELECT {keys}, {', '.join(metrics)} FROM {facts} GROUP BY {keys})"


def _company_sql(facts: str) -> str:
    return f"""
        SELECT company, country, industry, layoff_events, total_laid_off, avg_per_event,
               first_layoff_date, last_layoff_date, avg_pct_laid_off
        FROM {_totals_sql(facts, "company, country, industry")}"""


def _industry_sql(facts: str) -> str:
    return f"SELECT * FROM {_totals_sql(facts, 'industry')}"


def _country_sql(facts: str) -> str:
    return f"""
        SELECT country, layoff_events, companies_affected, total_laid_off,
               round(try_divide(total_laid_off * 100, sum(total_laid_off) OVER ()), 2) AS pct_of_global
        FROM {_totals_sql(facts, "country")}"""


def _monthly_sql(facts: str, months: int = ROLLING_MONTHS) -> str:
    return f"""
        SELECT year_month, year, month, total_laid_off AS monthly_total,
               round(avg(total_laid_off) OVER recent) AS rolling_{months:d}m_avg
        FROM {_totals_sql(facts, "year_month, year, month")}
        WINDOW recent AS (ORDER BY year_month ROWS {months - 1:d} PRECEDING)"""


def view_definitions(
    table: str, columns: Sequence[str], fact_view_name: str = FACT_VIEW
) -> dict[str, str]:
    """Return the SQL for the five views over a clean table with the given columns, starting with the fact view.

    ``table`` and ``fact_view_name`` are interpolated without escaping, so they must already be quoted.
    """
    return {
        FACT_VIEW: _fact_sql(table, columns),
        "v_company_summary": _company_sql(fact_view_name),
        "v_industry_summary": _industry_sql(fact_view_name),
        "v_country_summary": _country_sql(fact_view_name),
        "v_monthly_trend": _monthly_sql(fact_view_name),
    }


def _run_sql_on(statement: str, df: DataFrame) -> DataFrame:
    # Spark uncaches a DataFrame passed as an argument to sql(), so pass a derived one instead.
    return df.sparkSession.sql(statement, rows=df.filter("true"))


def fact_view(clean_events: DataFrame) -> DataFrame:
    """Return events with a non-null date and headcount, adding year, month and quarter."""
    return _run_sql_on(_fact_sql("{rows}", clean_events.columns), clean_events)


def company_summary(facts: DataFrame) -> DataFrame:
    """Summarize event count, layoffs, date range and percentage laid off by company, country and industry."""
    return _run_sql_on(_company_sql("{rows}"), facts)


def industry_summary(facts: DataFrame) -> DataFrame:
    """Summarize event count, companies affected, layoffs, percentage laid off and date range by industry."""
    return _run_sql_on(_industry_sql("{rows}"), facts)


def country_summary(facts: DataFrame) -> DataFrame:
    """Summarize event count, companies affected, layoffs and share of global layoffs by country."""
    return _run_sql_on(_country_sql("{rows}"), facts)


def monthly_trend(facts: DataFrame, months: int = ROLLING_MONTHS) -> DataFrame:
    """Return monthly layoffs and their rolling average, skipping months without events."""
    return _run_sql_on(_monthly_sql("{rows}", months), facts)
