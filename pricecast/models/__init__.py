"""Price models and model selection by weekly validation.

Every city is a feature, so model size grows with the data. Fitted models are therefore stored as DataFrames, and no
step needs to collect all rows or all weights on a single node.
"""
