"""ratecraft: rating analytics and prediction on Spark DataFrames.

The package cleans delivered ratings, makes repeatable stratified splits,
profiles the data, fits an additive bias model (global mean, item, user,
item-time-bin, user drift and genre effects), tunes it with batched
parameter sweeps, factorizes its residuals with a distributed truncated SVD
and reports RMSE and MAE for every stage.

Sub-packages:

* ``sources``    - readers for the stored tables, raw export lines and zip archives
* ``functions``  - Column expressions (release year, week/month rounding, time bins, drift, genre tokens)
* ``operators``  - DataFrame-in, DataFrame-out building blocks (cleaning, splits, model terms, sweeps, SVD)
* ``plans``      - the named jobs that read a data folder and answer one question each
* ``streaming``  - Structured Streaming jobs over the delivered ratings
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
