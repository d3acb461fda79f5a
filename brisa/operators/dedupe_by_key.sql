-- uses: weather_days
SELECT source_file, fecha, indicativo, nombre, provincia, altitud, tmed, prec, tmin, horatmin, tmax, horatmax, dir, velmedia,
  racha, horaracha, sol, presMax, presMin, hrMedia, hrMax, hrMin
FROM weather_days
QUALIFY row_number() OVER (PARTITION BY fecha, indicativo ORDER BY file_day DESC NULLS LAST, source_file DESC NULLS LAST,
  nombre DESC NULLS LAST, provincia DESC NULLS LAST, altitud DESC NULLS LAST, tmed DESC NULLS LAST, prec DESC NULLS LAST,
  tmin DESC NULLS LAST, horatmin DESC NULLS LAST, tmax DESC NULLS LAST, horatmax DESC NULLS LAST, dir DESC NULLS LAST,
  velmedia DESC NULLS LAST, racha DESC NULLS LAST, horaracha DESC NULLS LAST, sol DESC NULLS LAST, presMax DESC NULLS LAST,
  presMin DESC NULLS LAST, hrMedia DESC NULLS LAST, hrMax DESC NULLS LAST, hrMin DESC NULLS LAST) = 1
