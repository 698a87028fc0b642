"""Table operators: cleansing, modelling, quality checks, reports and sketches."""
