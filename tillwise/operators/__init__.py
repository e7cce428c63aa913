"""DataFrame-to-DataFrame operators: cleaning, profiling, sales, RFM, segmentation,
statistics and recommendations."""
