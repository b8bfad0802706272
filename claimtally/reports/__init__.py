"""Report functions, each with the signature ``(spark, source, ...) -> DataFrame``.

``source`` is a folder of typed tables or an existing :class:`~claimtally.Portfolio`. Sales and claims are
deduplicated unless a report states that it uses the tables as stored. String comparisons are always exact.
"""
