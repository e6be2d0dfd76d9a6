-- Non-null primary types outside the accepted list, exact match, with row counts.
SELECT primary_type, CAST(count(*) AS BIGINT) AS rows FROM crime_incidents
WHERE primary_type IS NOT NULL AND primary_type NOT IN ('BATTERY','THEFT','NARCOTICS','ASSAULT','BURGLARY','ROBBERY','DECEPTIVE PRACTICE','OTHER OFFENSE','CRIMINAL DAMAGE','WEAPONS VIOLATION','CRIMINAL TRESPASS','MOTOR VEHICLE THEFT','SEX OFFENSE','INTERFERENCE WITH PUBLIC OFFICER','OFFENSE INVOLVING CHILDREN','PUBLIC PEACE VIOLATION','PROSTITUTION','GAMBLING','CRIM SEXUAL ASSAULT','LIQUOR LAW VIOLATION','CRIMINAL SEXUAL ASSAULT','ARSON','STALKING','KIDNAPPING','INTIMIDATION','CONCEALED CARRY LICENSE VIOLATION','NON - CRIMINAL','HUMAN TRAFFICKING','OBSCENITY','PUBLIC INDECENCY','OTHER NARCOTIC VIOLATION','NON-CRIMINAL','HOMICIDE','NON-CRIMINAL (SUBJECT SPECIFIED)','RITUALISM','DOMESTIC VIOLENCE')
GROUP BY primary_type
