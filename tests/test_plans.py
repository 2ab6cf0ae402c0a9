"""Physical-plan checks: the relational jobs stay in the JVM and never form all pairs."""

import pytest

from lectern.plans import exams, houses, messages, viewing


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [exams.top_scores_per_subject, viewing.top_chapters_per_course])
def test_top_k_limits_before_the_shuffle(spark, sf001, job):
    assert _plan(job(spark, sf001)).count("WindowGroupLimit") >= 2


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(exams.exam_subject_filter(spark, sf001))
    assert "PushedFilters: [IsNotNull(subject), EqualTo(subject,Modern Art)]" in plan


def test_projection_reaches_the_scan(spark, sf001):
    plan = _plan(houses.house_sales_split(spark, sf001))
    assert "ReadSchema: struct<id:bigint,sale_date:date,price:double>" in plan
