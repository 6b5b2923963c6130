"""Article texts of twenty hand-written pages. All pages, names and comments are made up for the test.

In each page "+" starts a block of the article and "-" one around it; the tags before the bar hold it.
"""

from __future__ import annotations

import re

from unifeed.llm import pages

PAGES = """
- div | We use cookies to make this site work better for you. Accept
+ h1 | The lighthouse keepers of Sandel Bay
+ p | For ninety years a family of keepers lit the lamp each evening, whatever the weather.
+ p | When the last of them retired in 1974, the tower was switched to electricity.
- div | 2 comments
- div | Maria: Lovely story, thank you for posting this!
- div | Tom: My grandfather knew them well. Great article.
- div | Copyright 2019 Sandel Gazette. All rights reserved.

- table tr td a | Index
- table tr td a | Links
- table tr td | Advertisement: buy two tickets now and save 20%!
+ table tr td h2 | Growing beans in heavy soil
+ table tr td p | Beans will grow in clay if the bed is dug over in autumn and left to the frost.
+ table tr td p | Sow them two inches deep after the last cold nights of spring.
- table tr td | Webmaster: garden club. Last updated May 3, 2004

- div a | Home
- div a | Contact us
+ div h1 | How the canal was dug
+ div p | Work on the canal began in 1821 with four hundred men and as many shovels.
+ div p | It took them nine years to reach the river, and eleven more to pay the debts.
- div | Subscribe to our newsletter
- div | Enter your email address

- div | Sponsored
- div | Get your free trial today! Sign up now.
+ h2 | A short history of the pencil
+ p | Graphite was first used to mark sheep in the hills of northern England.
+ p | Only later did somebody think of putting it between two strips of wood.
- p | Privacy policy - Terms of service

- ul li a | News
- ul li a | Weather
+ h1 | Snow closes mountain road
+ p | The pass between the two valleys was closed on Tuesday after a night of heavy snow.
+ p | Drivers were sent back to the village, where the school hall was opened for them.
- h3 | Leave a comment
- p | I was stuck there for six hours, thanks to everyone who helped!
- p | Reply

- p | This website uses cookies. Read our privacy policy to learn more.
+ h1 | Baking bread at high altitude
+ p | Dough rises faster in thin air, so it should be knocked back twice before baking.
+ p | Use a little less yeast and a slightly hotter oven than the recipe says.
- p | You may also like
- p a | Five soups for winter

- div | Log in or register
+ div b | The clock in the market square
+ div | The clock has been four minutes slow since a storm bent its minute hand in 1932.
+ div | Nobody in the town wants it mended, because the trains are always late as well.
- div | © 2011 Market Town Society. Powered by WordPress

- nav a | Start
+ article h1 | Otters return to the lower river
+ article p | Three young otters were seen below the weir last week.
+ article p | All rights reserved for fishing there were bought back by the county.
- footer | Contact the editors

- div.menu a | Start
+ div.post h1 | Mending a leaking roof
+ div.post p | Look for the leak while it rains and mark the place with chalk.
- ol.commentlist li | Jane says: I used tar and it held for years.
- div.respond | Leave a Reply
- div.sidebar | Recent Posts
- div.sidebar | Archives

- header | The Daily Plover
+ main h1 | Council votes for new bridge
+ main p | The vote was close, with nine members for the bridge and eight against it.
- aside | Most read this week
- footer | Terms and conditions

- div.cookie-banner | Cookies help us to deliver our services.
+ div.entry-content p | The violin was found in an attic, wrapped in a curtain.
+ div.entry-content p | Its maker had signed the inside of the belly in pencil.
- div.comments p | What a find, congratulations!

- div.navbar a | Forum
+ article h1 | Why cats knead
+ article p | Kittens knead to make the milk flow, and many never give up the habit.
- article div.advert | Premium food for your cat
+ article p | Some only do it on wool.
- section.related a | Why dogs dig

- form | Search this site
+ article p | The ferry runs every hour from six in the morning.
+ article ul li | Bicycles travel free.
+ article ul li | Dogs need a ticket.
- div.newsletter | Sign up for weekly travel tips

- div.header | Rivers and Lakes Magazine
+ div.article h1 | The pike that would not die
+ div.article p | It had been caught four times, and each time it had bitten through the line.
- div.share | Share on Facebook
- div.footer | Imprint

- nav ul li a | Recipes
+ main article h1 | Pickled plums
+ main article p | Prick the plums with a needle so that they don't burst.
+ main article blockquote p | My aunt always added a clove.
- main section.comments p | Mine went cloudy, any idea why?

- div.topbar | Call us today
+ section.article p | The mill stopped in 1958, when the stream was led into a pipe.
- div.widget | Tags
- footer p | Site by Brook Design

- aside.alert | Your browser is out of date.
+ article h2 | Winter stars
+ article p | Orion stands in the south at midnight in December.
+ article figure figcaption | Orion over the harbour
- div.replies p | Beautiful photo!

- nav a | Archive
+ main p | The tunnel is two miles long and has a bend in the middle.
+ main p | The bend was a mistake.
- div.ads | Cheap train tickets
- div.copyright | 2020 Railway Friends

- div.promo | Members save ten percent
+ article h1 | Learning to whistle
+ article p | Wet your lips and blow gently.
- div.comments div.comment | It works! My sister is furious.

- header nav a | Shop
+ article p | Moss grows on the side of the tree that stays damp, which is not always north.
- section.comments p | I got lost because of that rule.
- footer ul li a | Accessibility
"""


def page(lines: str) -> tuple[str, str]:
    """The page's html and the text of its article."""
    html, kept = "<html><body>", []
    for sign, path, text in re.findall(r"([+-]) (.*?) \| (.*)", lines):
        steps = [step.split(".") for step in path.split()]
        html += "".join(f"<{tag}{''.join(f' class={name}' for name in names)}>" for tag, *names in steps)
        html += text + "".join(f"</{tag}>" for tag, *_ in reversed(steps))
        kept += [text] * (sign == "+")
    return html, "\n".join(kept)


def test_articles_of_hand_written_pages(spark):
    made = [page(p) for p in PAGES.strip().split("\n\n")]
    rows = spark.createDataFrame([(i, "u", html) for i, (html, _) in enumerate(made)],
                                 "page_id long, url string, html string")
    got = {r.page_id: r.text for r in pages.extract_text(rows).collect()}
    wrong = [(i, got[i], want) for i, (_, want) in enumerate(made) if got[i] != want]
    assert len(made) == 20 and len(wrong) <= 2, wrong
