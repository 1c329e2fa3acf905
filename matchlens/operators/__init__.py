"""DataFrame-to-DataFrame operators: conforming, form, context, ratings, standings, forecasts, serving, lab."""
