"""Analytics not covered by the marts. Inputs are silver or gold DataFrames, stored or derived.

``recalls`` always refers to silver recalls including their internal columns, as returned by
``warehouse.read(SILVER_RECALL, internal=True)`` or ``silver.recalls(reports)``.
"""
