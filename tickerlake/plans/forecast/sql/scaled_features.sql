-- uses: model_features
SELECT symbol, date,
       if(max(COLUMNS(* EXCLUDE (symbol, date))) OVER w - min(COLUMNS(* EXCLUDE (symbol, date))) OVER w < 1e-9, 0,
          (COLUMNS(* EXCLUDE (symbol, date)) - min(COLUMNS(* EXCLUDE (symbol, date))) OVER w)
          / (max(COLUMNS(* EXCLUDE (symbol, date))) OVER w - min(COLUMNS(* EXCLUDE (symbol, date))) OVER w)),
       min(m.close_price) OVER w AS close_min, max(m.close_price) OVER w AS close_max
FROM model_features m
WINDOW w AS (PARTITION BY symbol)
