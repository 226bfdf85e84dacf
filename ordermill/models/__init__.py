"""Models trained on the cleaned tables.

Models that take a cutoff train only on data available before it and return the actual outcome with each prediction,
so every run doubles as a backtest. Set the cutoff to today to forecast future outcomes.
"""
