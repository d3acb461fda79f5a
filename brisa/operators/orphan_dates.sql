-- uses: daily_mart
SELECT fecha FROM daily_mart WHERE false
