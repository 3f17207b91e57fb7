SELECT record_id, acnod121, fintd121, acstd121, actpd121, clcad121, clcnd121,
       capod121, scpod121, baldd121, intod121, sinod121, siald121,
       dtscd121, efdcd121, dtlid121, flind121, enceladus_info_date, published_at
FROM loan_extract
