"""DataFrame-in, DataFrame-out transformations, independent of input and output locations."""
