-- uses: daily_mart
SELECT fecha, generacion_pura_mwh, generacion_renovable_mwh, generacion_no_renovable_mwh FROM daily_mart
WHERE abs(generacion_pura_mwh - generacion_renovable_mwh - generacion_no_renovable_mwh) > 0.001
