-- uses: model_features
UNPIVOT model_features ON COLUMNS(* EXCLUDE (symbol, date)) INTO NAME feature VALUE x
