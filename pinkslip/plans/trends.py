"""Historical trends and forecasts by segment."""

from pyspark.sql import DataFrame, SparkSession

from pinkslip.models import forecast
from pinkslip.operators import trends
from pinkslip.plans.inputs import facts


def segment_rolling_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly rolling trend and its peak for each country and industry pair."""
    return trends.segment_rolling_trends(facts(spark, data_dir))


def calendar_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each industry's rolling trend, zero-filling months with no events."""
    return trends.calendar_rolling_trend(facts(spark, data_dir))


def industry_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each industry's rank per year and its year-over-year change."""
    return trends.industry_yearly_change(facts(spark, data_dir))


def yearly_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the year-over-year change to companies that started, resumed, continued or stopped layoffs."""
    return trends.yearly_change_drivers(facts(spark, data_dir))


def forecast_monthly_layoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next three months for each country and industry pair, with 80% prediction intervals."""
    return forecast.forecast_monthly_layoffs(facts(spark, data_dir))


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast and compare its error with a naive last-month baseline."""
    return forecast.evaluate_forecast_accuracy(facts(spark, data_dir))
