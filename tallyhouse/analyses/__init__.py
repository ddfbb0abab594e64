"""Standard business analyses, each a function that takes marts and returns a DataFrame.

`lines` parameters accept the sales fact table or a cheaper substitute provided by `Warehouse`.
Unpartitioned windows are used only on aggregated data, such as one row per week or category.
"""
