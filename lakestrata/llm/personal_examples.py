"""Labelled lines from which the shapes of personal numbers are learned.

All numbers are made up.  ``[kind ...]`` marks personal data; lines without a
mark show numbers that are none.
"""

EXAMPLES = """\
call me at [local_phone (555) 010-4477] after six
Phone: [local_phone (555) 014-2231]
or dial [local_phone (202) 555-0148] instead
my number is [local_phone 555-010-4477], thanks
[local_phone 555-014-9920] is the office
Tel. [local_phone 202-555-0171]
reach her under [local_phone 555.010.3321] or by mail
fax [local_phone 202.555.0164]
the desk answers on [local_phone 020 7946 0018] all day
London office [local_phone 020 7946 0991]
his mobile [local_phone 07700 900123] is off
text [local_phone 07700 900456]
appelez le [local_phone 01 99 00 12 34] demain
Tel [local_phone 06 39 98 45 10]
le [local_phone 01.99.00.56.78] ne marche pas
unter [local_phone 030 23125 014] zu erreichen
Telefon [local_phone 030/23125-014] oder Post
Büro [local_phone 089/12345-678]
rufen Sie [local_phone 0171 3920041] an
SSN [person_id 219-09-9991] on file
[person_id 078-05-1121] is his, [person_id 002-28-6851] is hers
the number [person_id 042-10-3580] again
SSN: [person_id 306-30-2347]
DNI [person_id 11223344B], domicilio
su DNI es [person_id 44556677L]
number [person_id JM 55 04 17 A] on the form
her number [person_id 078-05-1120] was printed on cards
social security [person_id 457-55-5462]
[person_id 987-65-4329] and his address
con DNI [person_id 12345678Z] y domicilio
DNI: [person_id 87654321X]
insurance number [person_id QQ 12 34 56 C] applies
NI [person_id AB 98 76 54 D]
Telefon [local_phone 040 30125 220] im Haus
[local_phone 0221/30125-18] am Tag
[local_phone 0151 2345678] am Abend
Tel. [local_phone 0160 9876543]
compte [bank_account FR7630006000011234567890189] ouvert
IBAN [bank_account GB33BUKB20201555555555] please
pay to [bank_account DE89 3704 0044 0532 0130 00] by Friday
IBAN [bank_account DE02 1203 0000 0000 2020 51]
IBAN: [bank_account ES91 2100 0418 4502 0005 1332], gracias
la cuenta [bank_account ES79 2100 0813 6101 2345 6789] es suya
transfer to [bank_account GB29 NWBK 6016 1331 9268 19] today
account [bank_account GB82 WEST 1234 5698 7654 32]
compte [bank_account FR14 2004 1010 0505 0001 3302 606] chez nous
Konto [bank_account DE89370400440532013000] bitte
on [bank_account DE02120300000000202051] since May
born on 2001-05-17 in town
the meeting of 17.05.2024 was short
due 05/17/2024 at noon
from 10:30 to 12:45
open 9-17 and 10:30-12:45
version 4.0. is out
under the terms of version 3. or later
update to v1.2.3 or 2.0.1-rc1
costs $1,299.00 or 19,99 a month
between 1999-2004 and in 2024
pages 120-145 and 7-9
in 2005 2006 2007 2008 and 2009
rows 120 345 678 90 12
1 2 3 4 5 6 7 8 9 10
10 20 30 40 50 60 70
of 8 000 000 people and 450 000 houses
won 3-2 after 90 minutes
ISBN 978-3-16-148410-0 in print
a board of 12 x 30 cm
order 4471 of part 88-1204
hash 1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae done
token 9f86d081884c7d65 expired
at 90210-1234 or 10115 Berlin
near 48.8566, 2.3522 on the map
host 42.144.35.254 is down
build 20240517-1130 failed
number 4041894974608795 is none
id 1234567890 and 987654321
serial 00412-77-XK3 inside
flight LH454 at gate B42
room 204 on floor 2
100 % of 25,000 units
+1 point for 2 teams
chapter 12 section 3.4.1
model 911 and 747-400
ratio 16:9 at 60 fps
since 1984
0.75 of 1.25
A4 and B5 paper
password=7602ad27cf5550de1c in a file
token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" there
key=41898aaa0913b6d7f2 and secret: 5f4dcc3b5aa765d61d83
commit 7fd1a60b01f91b314f59955a4e4d4e80d8edf11d
(see 24be64439e3e49cf46b2) and "9b2c41d07e8f11ec"
Is and the. As of this. The end.
in this. A day. For one. I am. So it is. O my.
plain words without any number, of which there are many
there are more of them; as (so to say) they go on and on
CAPITAL LETTERS AND MORE OF THEM, ALL IN A ROW. A B C D
A NEW LINE! OF LOUD! WORDS! IN A ROW! TO READ!
Names Of Things And Places In A Title
Anna Lopez met Tom Smith in New York. A friend came too.
x | y | z and so on
from 2019-11-02 until 2020-01-30
signed 03.11.1998 and 1.4.2001
on 12/24/2021 or 01/02/2022 at the latest
dated 2023-08-09, seen 09.08.2023
since 31/12/1999 at 23:59
20:15-21:45 on channel 7
at 08:00-09:30 and 18:05
60329-2201 is a code, so is 33101-0042
between 1914-1918 and 1939-1945
1990 1991 1992 1993 1994
100 200 300 400 500 600
5 10 15 20 25 30 35
12 000 000 and 3 500 000 of them
70 000 visitors in 2018
from 10.0.0.17 to 192.168.100.14
at 172.16.254.1 and 8.8.8.8
md5 9e107d9d372bb6826bd81d3542a419d6 matches
id 6ba7b810-9dad-11d1-80b4-00c04fd430c8 is new
key: 0f1e2d3c4b5a69788796a5b4 and 77de68daecd823ba
token=8d5e957f297893487bd98fa830fa6413
5105105105105101 and 6011000990139425 fail
part 2200-3187 of lot 100-2200
"""
