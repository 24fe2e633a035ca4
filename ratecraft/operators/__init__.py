"""DataFrame-in, DataFrame-out operators: cleaning, splits, model terms, sweeps, exploration and SVD."""
