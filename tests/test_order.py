"""Jobs whose output order is part of their result."""

from troika import jobs


def test_birthday_histograms_are_ordered_null_first(spark, data_root):
    tables = f"{data_root}/odd"
    for job in (jobs.birthdays_by_month, jobs.birthdays_by_month_wrap32, jobs.birthdays_external_table):
        months = [r.month for r in job(spark, tables).collect()]
        assert months[0] is None
        assert months[1:] == sorted(months[1:])
